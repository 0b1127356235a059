SELECT request_id, digits,
       CASE WHEN len(digits) < 8 THEN 'invalid' WHEN count(user_id) > 0 THEN 'matched'
            ELSE 'not_found' END AS outcome,
       count(user_id) AS match_count, min(user_id) AS user_id
FROM (
    SELECT DISTINCT request_id, regexp_replace(coalesce(phone, ''), '\D', '', 'g') AS digits
    FROM web_requests WHERE page = 'login'
)
LEFT JOIN app_users ON len(digits) >= 8 AND right(phone, 8) = right(digits, 8)
    AND phone LIKE '%' || if(len(digits) < 10, digits, left(digits, 2) || '%' || right(digits, 8))
GROUP BY request_id, digits
