-- The reports of 2023 to 2026 (UTC), each row tagged with its year.
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario AS DOUBLE) * o.quantidade AS valor_total,
       o.data_criacao AS data_pedido,
       CAST(date_part('year', timezone('UTC', o.data_criacao)) AS INTEGER) AS ano
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE o.data_criacao >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND o.data_criacao < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND p.status = false AND p.avaliacao_fraude.fraude = false
