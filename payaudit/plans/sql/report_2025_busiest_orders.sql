-- The 20 orders of the 2025 report with the most report rows (attempts),
-- with their distinct payment methods and largest order total.
SELECT id_pedido, tentativas, formas, valor_total,
       row_number() OVER (ORDER BY tentativas DESC, id_pedido ASC) AS posicao
FROM (
  SELECT o.id_pedido,
         count(*) AS tentativas,
         count(DISTINCT p.forma_pagamento) AS formas,
         max(CAST(o.valor_unitario AS DOUBLE) * o.quantidade) AS valor_total
  FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
  WHERE o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND p.status = false AND p.avaliacao_fraude.fraude = false
  GROUP BY o.id_pedido
) AS per_order
ORDER BY posicao
LIMIT 20
