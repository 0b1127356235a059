SELECT tenant_id, party_id, master_id, group_size FROM party_groups
