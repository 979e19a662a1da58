SELECT member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type) ELSE 'number' END AS kind,
    count(*) AS records, count(*) / (SELECT count(object) FROM messages) AS share,
    min(sent_day) AS first_sent_day, max(sent_day) AS last_sent_day
FROM messages, LATERAL json_each(object) AS member
GROUP BY field_name, kind
