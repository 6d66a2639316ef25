-- The declined-but-legitimate report for 2025 (UTC), in report order.
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario AS DOUBLE) * o.quantidade AS valor_total,
       o.data_criacao AS data_pedido
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND p.status = false AND p.avaliacao_fraude.fraude = false
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido NULLS FIRST,
         id_pedido NULLS FIRST, valor_total NULLS FIRST
