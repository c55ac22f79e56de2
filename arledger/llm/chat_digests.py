"""What formatted conversations say once they are read back."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.chat_threads import parsed, unescaped

DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(text: str, loss: list[dict]) -> dict:
    turns = parsed(text)
    words = "".join(unescaped(text[span["start"] : span["stop"]]) for span in loss)
    said = "".join(f"{role}\n{body}\n" for role, body in turns)
    return {
        "n_turns": len(turns),
        "turns_sha256": sha256(said.encode()).hexdigest(),
        "loss_chars": len(words),
        "loss_sha256": sha256(words.encode()).hexdigest(),
        "formatted_chars": len(text),
    }


def conversation_digests(conversations: DataFrame, id_column: str) -> DataFrame:
    """Turns and text under the loss mask of each formatted conversation, as counts and hashes."""

    @F.arrow_udf(DIGEST)
    def read(texts: pa.Array, losses: pa.Array) -> pa.Array:
        kinds = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]
        rows = [_digest(text.as_py(), loss.as_py()) for text, loss in zip(texts, losses)]
        return pa.array(rows, pa.struct([*kinds, ("formatted_chars", pa.int64())]))

    found: Column = read.asNondeterministic()("text", "loss")
    return conversations.select(id_column, found.alias("found")).select(id_column, "found.*")
