SELECT * FROM findings WHERE kind = 'PRODUTO_INEXISTENTE'
