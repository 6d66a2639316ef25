-- Order rows created in 2025, UTC: [2025-01-01 00:00, 2026-01-01 00:00).
SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente
FROM pedidos
WHERE data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
