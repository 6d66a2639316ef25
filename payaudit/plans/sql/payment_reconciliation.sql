-- Each order's value against the sum of its approved payments, in cents.
WITH totals AS (
  SELECT id_pedido, CAST(valor_unitario AS DOUBLE) * quantidade AS total FROM pedidos WHERE id_pedido IS NOT NULL
), due AS (
  SELECT id_pedido, count(DISTINCT cents) AS different, min(cents) AS cents
  FROM (SELECT id_pedido, CASE WHEN abs(total) < 1e15 THEN CAST(round(total, 2) AS DECIMAL(38, 2)) END AS cents FROM totals)
  GROUP BY id_pedido
), approved AS (
  SELECT id_pedido, CAST(valor_pagamento AS DOUBLE) AS amount
  FROM (SELECT DISTINCT * FROM pagamentos) WHERE status
), paid AS (
  SELECT id_pedido, count(*) AS n, count(cents) AS known, sum(cents) AS cents
  FROM (SELECT id_pedido, CASE WHEN abs(amount) < 1e15 THEN CAST(round(amount, 2) AS DECIMAL(38, 2)) END AS cents FROM approved)
  GROUP BY id_pedido
), settled AS (
  SELECT id_pedido, CASE WHEN different = 1 THEN due.cents END AS valor_pedido, coalesce(n, 0) AS aprovados,
         CASE WHEN n IS NULL THEN 0 WHEN known = n THEN paid.cents END AS valor_pago
  FROM due LEFT JOIN paid USING (id_pedido)
)
SELECT id_pedido, valor_pedido, aprovados, CAST(valor_pago AS DECIMAL(38, 2)) AS valor_pago,
       CAST(valor_pago - valor_pedido AS DECIMAL(38, 2)) AS diferenca
FROM settled
