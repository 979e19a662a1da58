SELECT province_code, arg_max(name, line_no) AS province, max(line_no) AS line_no, count(*) AS line_count,
    count(DISTINCT name) > 1 AS is_conflicting
FROM usable_lines GROUP BY province_code
