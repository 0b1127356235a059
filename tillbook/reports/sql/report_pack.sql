SELECT tenant_id, report_type, label, position, total, qty FROM rankings
