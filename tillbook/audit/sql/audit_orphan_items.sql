SELECT * FROM findings WHERE kind = 'ITEM_SEM_VENDA'
