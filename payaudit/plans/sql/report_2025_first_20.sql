-- The first 20 rows of the 2025 report, with their positions.
SELECT * FROM (
  SELECT o.id_pedido, o.uf, p.forma_pagamento,
         CAST(o.valor_unitario AS DOUBLE) * o.quantidade AS valor_total,
         o.data_criacao AS data_pedido,
         row_number() OVER (
           ORDER BY o.uf NULLS FIRST, p.forma_pagamento NULLS FIRST, o.data_criacao NULLS FIRST,
                    o.id_pedido NULLS FIRST,
                    CAST(o.valor_unitario AS DOUBLE) * o.quantidade NULLS FIRST
         ) AS posicao
  FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
  WHERE o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND p.status = false AND p.avaliacao_fraude.fraude = false
) AS ranked
WHERE posicao <= 20
ORDER BY posicao
