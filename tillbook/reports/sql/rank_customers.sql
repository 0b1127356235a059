SELECT tenant_id, label, position, total, qty FROM rankings WHERE report_type = 'customer'
