SELECT * EXCLUDE (cost) FROM named_products SEMI JOIN active_stores USING (tenant_id)
