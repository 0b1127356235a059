SELECT * FROM findings WHERE kind = 'VENDA_SEM_ITENS'
