SELECT * FROM findings WHERE kind = 'PAGAMENTO_INVALIDO'
