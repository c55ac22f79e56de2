-- uses: landed_lines
SELECT 'Resumo por Data' AS sheet, 'data_pagamento,Valor Dívida,Valor Recebido' AS header,
  (SELECT count(DISTINCT payment_date) FROM ledger_entries WHERE payment_date IS NOT NULL AND paid IS NOT NULL) AS rows
UNION ALL
SELECT 'Clientes', 'apelido,Valor Dívida,Valor Pago',
  (SELECT count(DISTINCT c.name) FROM ledger_entries p JOIN debtor_accounts c ON p.customer_id = c.id WHERE c.name IS NOT NULL)
UNION ALL
SELECT 'Datas', 'Data,Valor Dívida,Valor Pago', (SELECT count(*) FROM ledger)
UNION ALL
SELECT 'Devedores', 'Cliente,Valor Dívida,Valor Pago', (SELECT count(*) FROM balances)
