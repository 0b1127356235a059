SELECT tenant_id, kind, subject_id, action, target_id, message
FROM findings
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, kind ORDER BY target_id NULLS LAST, subject_id
) <= 50
