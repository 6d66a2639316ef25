-- Every order row with every payment row of the same id, unfiltered.
SELECT o.id_pedido, o.produto, o.valor_unitario, o.quantidade, o.data_criacao, o.uf, o.id_cliente,
       p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento, p.avaliacao_fraude
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
