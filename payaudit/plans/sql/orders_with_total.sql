-- Every order row with valor_total = price widened to DOUBLE times quantity.
SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente,
       CAST(valor_unitario AS DOUBLE) * quantidade AS valor_total
FROM pedidos
