-- The five report columns for every order-payment pair, unfiltered.
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario AS DOUBLE) * o.quantidade AS valor_total,
       o.data_criacao AS data_pedido
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
