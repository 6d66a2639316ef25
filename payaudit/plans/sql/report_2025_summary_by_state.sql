-- Per state and payment method of the 2025 report: rows, distinct orders, and
-- the exact total value (each row's total rounded to 6 decimals, summed as DECIMAL).
SELECT o.uf, p.forma_pagamento,
       count(*) AS linhas,
       count(DISTINCT o.id_pedido) AS pedidos,
       CAST(sum(TRY_CAST(CAST(o.valor_unitario AS DOUBLE) * o.quantidade AS DECIMAL(38, 6))) AS DECIMAL(38, 6)) AS valor_total,
       count(*) FILTER (o.valor_unitario * o.quantidade IS NOT NULL
                        AND TRY_CAST(CAST(o.valor_unitario AS DOUBLE) * o.quantidade AS DECIMAL(38, 6)) IS NULL) AS fora_do_total
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND p.status = false AND p.avaliacao_fraude.fraude = false
GROUP BY o.uf, p.forma_pagamento
ORDER BY o.uf NULLS FIRST, p.forma_pagamento NULLS FIRST
