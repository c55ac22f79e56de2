"""Main text of web pages, from a recurrent network that labels every block.

A bidirectional LSTM reads a page's blocks in order, so each block is judged with
the whole page in view.  A block is described by the elements it stands in, its
hashed words, its length and its share of link text.

The network is trained on pages whose markup tells the article apart.  Their
blocks are set into many page layouts, so that it learns menus, notices, adverts
or comments under other names too.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.frames import batch_slices
from arledger.llm.page_blocks import Block, page_blocks
from arledger.llm.training import Adam, sigmoid

PATH_SLOTS, WORD_SLOTS, VECTOR = 2048, 4096, 12
#: Pages that are read side by side.
ROWS = 128

#: Elements that hold the article, and elements inside or outside it that hold something else.
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset(["nav", "aside", "footer", "form", "header", "button", "select", ".ad", ".ads", ".comment", ".comments"])

#: Layouts for training.  Each is a list of alternatives, with {} for the content.
ARTICLE_LAYOUTS = [
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
    '<div id="main-content"><div class="post">{}</div></div>', '<section class="article-body">{}</section>',
    '<div class="entry-content">{}</div>', '<div id="story">{}</div>', '<div class="wrapper"><div class="text">{}</div></div>',
]
BEFORE_LAYOUTS = [
    "<nav>{}</nav>", "<header>{}</header>", '<div class="menu">{}</div>', '<ul class="navbar">{}</ul>', '<div id="header">{}</div>',
    '<div class="breadcrumbs">{}</div>', '<div class="cookie-notice">{}</div>', '<div class="banner">{}</div>',
    '<div class="ad">{}</div>', '<div role="navigation">{}</div>', '<div class="consent" role="dialog">{}</div>', '<form class="search">{}</form>',
]
INSIDE_LAYOUTS = [
    '<div class="ad">{}</div>', "<aside>{}</aside>", '<div class="share">{}</div>', '<div class="newsletter"><form>{}</form></div>',
    '<div class="related">{}</div>', '<div class="advert sponsored">{}</div>', '<div class="promo">{}</div>', '<div class="notice">{}</div>',
]
AFTER_LAYOUTS = [
    "<footer>{}</footer>", "<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="footer">{}</div>', "<form>{}</form>",
    '<section class="comments">{}</section>', '<div id="comments"><div class="comment">{}</div></div>', '<div class="related-posts">{}</div>',
    '<ol class="comment-list">{}</ol>', '<div class="legal">{}</div>', '<div class="subscribe"><form>{}</form></div>',
    '<section id="discussion"><article class="comment">{}</article></section>', '<div class="widget">{}</div>',
]


def marked_main(block: Block) -> bool:
    """Whether the page's own markup says that the block belongs to the article."""
    return not ARTICLE.isdisjoint(block.path) and ASIDE.isdisjoint(block.path)


def laid_out(main: list[str], others: list[str], chance: random.Random) -> tuple[str, list[bool]]:
    """A training page made of the given texts, and whether each of its blocks is main text."""
    labels: list[bool] = []

    def part(layouts: list[str]) -> str:
        layout = chance.choice(layouts)
        texts = [chance.choice(others if chance.random() < 0.6 or not main else main) for _ in range(chance.choice([1, 1, 2, 4]))]
        labels.extend([False] * len(texts))
        item = "li" if layout[1:3] in ("ul", "ol") else chance.choice(["p", "div", "li"])
        inner = [f'<a href="/">{html.escape(t)}</a>' if len(t) < 40 and chance.random() < 0.6 else html.escape(t) for t in texts]
        return layout.format("".join(f"<{item}>{t}</{item}>" for t in inner))

    page = "".join(part(BEFORE_LAYOUTS) for _ in range(chance.randrange(4)))
    article = ""
    for place, text in enumerate(main):
        tag = "h1" if place == 0 else chance.choice(["p"] * 8 + ["h2", "li", "blockquote"])
        article += f"<{tag}>{html.escape(text)}</{tag}>"
        labels.append(True)
        if chance.random() < 0.06:
            article += part(INSIDE_LAYOUTS)
    page += chance.choice(ARTICLE_LAYOUTS).format(article)
    page += "".join(part(AFTER_LAYOUTS) for _ in range(chance.randrange(4)))
    return f"<html><body>{page}</body></html>", labels


def _features(blocks: list[Block]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Path slots, word slots and plain numbers of each block."""
    paths = [np.array([crc32(name.encode()) % PATH_SLOTS for name in b.path] or [0]) for b in blocks]
    words = [np.array([crc32(w) % WORD_SLOTS for w in b.text.lower().encode("utf-8", "replace").split()]) for b in blocks]
    plain = [(np.log1p(len(b.text)) / 6, b.link_chars / len(b.text), 1.0) for b in blocks]
    return paths, words, np.array(plain, np.float32).reshape(-1, 3)


def _mean_vectors(table: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(s) for s in slots])
    return np.add.reduceat(table[np.concatenate(slots)], np.cumsum(sizes) - sizes) / sizes[:, None].astype(np.float32)


def _spread(gradient: np.ndarray, slots: list[np.ndarray], size: int) -> np.ndarray:
    """Gradient of the table behind ``_mean_vectors``."""
    sizes = np.array([len(s) for s in slots])
    owner, flat = np.repeat(np.arange(len(slots)), sizes), np.concatenate(slots)
    shares = gradient / sizes[:, None]
    return np.stack([np.bincount(flat, column[owner], size) for column in shares.T], axis=1).astype(np.float32)


def lstm_forward(inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """States after every step (steps, rows, units), and what the way back needs."""
    units = len(recurrent)
    state = cell = np.zeros((inputs.shape[1], units), np.float32)
    states, kept = [], []
    for x, on in zip(inputs @ weights, mask[:, :, None]):
        gates = x + state @ recurrent
        keep, take, show = np.split(sigmoid(gates[:, : 3 * units]), 3, axis=1)
        fresh = np.tanh(gates[:, 3 * units :])
        new = keep * cell + take * fresh
        shown = np.tanh(new)
        kept.append((state, cell, keep, take, show, fresh, shown))
        cell, state = on * new + (1 - on) * cell, on * show * shown + (1 - on) * state
        states.append(state)
    return np.stack(states), kept


def lstm_backward(
    wanted: np.ndarray, inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray, recurrent: np.ndarray, kept: list
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the inputs and of both weights, given those of all states."""
    to_inputs, to_weights, to_recurrent = np.zeros_like(inputs), np.zeros_like(weights), np.zeros_like(recurrent)
    to_state = to_cell = np.zeros_like(wanted[0])
    for step in reversed(range(len(wanted))):
        state, cell, keep, take, show, fresh, shown = kept[step]
        on, total = mask[step][:, None], to_state + wanted[step]
        new = on * (total * show * (1 - shown**2) + to_cell)
        gates = np.hstack([
            new * cell * keep * (1 - keep), new * fresh * take * (1 - take),
            on * total * shown * show * (1 - show), new * take * (1 - fresh**2),
        ])
        to_weights += inputs[step].T @ gates
        to_recurrent += state.T @ gates
        to_inputs[step] = gates @ weights.T
        to_state = gates @ recurrent.T + (1 - on) * total
        to_cell = new * keep + (1 - on) * to_cell
    return to_inputs, to_weights, to_recurrent


@dataclass
class BlockModel:
    """``weights``: path and word vectors, both directions' input and recurrent weights, output."""

    weights: list[np.ndarray]

    @staticmethod
    def fresh(units: int, seed: int) -> BlockModel:
        chance = np.random.default_rng(seed)
        width = 2 * VECTOR + 3
        shapes = [(PATH_SLOTS, VECTOR), (WORD_SLOTS, VECTOR), *[(width, 4 * units), (units, 4 * units)] * 2, (2 * units, 1)]
        return BlockModel([(chance.standard_normal(shape) * 0.2).astype(np.float32) for shape in shapes])

    def run(self, pages: list[list[Block]]) -> tuple:
        """Probability that each block of some pages is main text: (blocks, pages), and the steps on the way."""
        sizes = np.array([len(page) for page in pages])
        mask = (np.arange(sizes.max())[:, None] < sizes).astype(np.float32)
        paths, words, plain = _features([block for page in pages for block in page])
        vectors = np.hstack([_mean_vectors(self.weights[0], paths), _mean_vectors(self.weights[1], words), plain])
        inputs = np.zeros((*mask.shape[::-1], vectors.shape[1]), np.float32)
        inputs[mask.T > 0] = vectors
        inputs = np.ascontiguousarray(inputs.transpose(1, 0, 2))
        ahead, ahead_kept = lstm_forward(inputs, mask, *self.weights[2:4])
        back, back_kept = lstm_forward(inputs[::-1], mask[::-1], *self.weights[4:6])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return sigmoid(states @ self.weights[6])[:, :, 0], mask, inputs, states, ahead_kept, back_kept, paths, words

    def gradients(self, pages: list[list[Block]], labels: list[list[bool]]) -> list[np.ndarray]:
        found, mask, inputs, states, ahead_kept, back_kept, paths, words = self.run(pages)
        wanted = np.zeros_like(found)
        wanted.T[mask.T > 0] = np.concatenate(labels)
        delta = ((found - wanted) * mask / mask.sum())[:, :, None].astype(np.float32)
        to_states, units = delta @ self.weights[6].T, len(self.weights[3])
        ahead = lstm_backward(to_states[:, :, :units], inputs, mask, *self.weights[2:4], ahead_kept)
        back = lstm_backward(to_states[::-1, :, units:], inputs[::-1], mask[::-1], *self.weights[4:6], back_kept)
        vectors = (ahead[0] + back[0][::-1]).transpose(1, 0, 2)[mask.T > 0]
        return [
            _spread(vectors[:, :VECTOR], paths, PATH_SLOTS),
            _spread(vectors[:, VECTOR : 2 * VECTOR], words, WORD_SLOTS),
            *ahead[1:],
            *back[1:],
            np.einsum("tnu,tnk->uk", states, delta),
        ]

    def labels(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        for rows in (order[i : i + ROWS] for i in range(0, len(order), ROWS)):
            chances = self.run([pages[i] for i in rows])[0]
            for column, i in enumerate(rows):
                found[i] = chances[: len(pages[i]), column] > 0.5
        return found


def train_block_model(
    pages: DataFrame, html_column: str = "html", sample_pages: int = 300, steps: int = 250, units: int = 12, seed: int = 5
) -> BlockModel:
    """Fit the network on a bounded sample of pages whose markup names the article."""
    place = F.xxhash64(html_column)
    marked = pages.where(F.col(html_column).rlike("(?i)<(article|main)[ >]"))
    ids = [row[0] for row in marked.select(place.alias("place")).distinct().orderBy("place").limit(sample_pages).collect()]
    rows = marked.where(place.isin(ids)).select(html_column).dropDuplicates().collect() if ids else []
    read = [page_blocks(row[0]) for row in sorted(rows)]
    chance, model = random.Random(seed), BlockModel.fresh(units, seed)
    others = [b.text for page in read for b in page if not marked_main(b)] or ["Menu"]
    articles = [texts for page in read if (texts := [b.text for b in page if marked_main(b)][:60])] or [["Text"]]
    adam = Adam(model.weights, steps)
    for _ in range(steps):
        batch, labels = [], []
        while len(batch) < 16:
            if read and chance.random() < 0.25:
                blocks = chance.choice(read)[:80]
                wanted = [marked_main(b) for b in blocks]
            else:
                page, wanted = laid_out(chance.choice(articles)[: chance.choice([3, 10, 60])], others, chance)
                blocks = page_blocks(page)
            if blocks and len(blocks) == len(wanted):
                batch.append(blocks)
                labels.append(wanted)
        adam.update(model.gradients(batch, labels))
    return model


def main_text_of(model: BlockModel, page: Column) -> Column:
    """Main text of a whole HTML page, a line per block; empty for a null page or one without an article."""

    def texts(pages: pa.Array) -> Iterator[str]:
        for part in batch_slices(pages):
            blocks = [page_blocks(page.as_py() or "") for page in part]
            for page, main in zip(blocks, model.labels(blocks)):
                yield "\n".join(block.text for block, keep in zip(page, main) if keep)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(texts(pages), pa.string())

    return extract.asNondeterministic()(page)
