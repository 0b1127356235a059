SELECT * FROM findings WHERE kind = 'LIXO_VENDA_ELIMINADA'
