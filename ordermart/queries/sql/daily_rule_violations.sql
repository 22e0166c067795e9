SELECT landing_date, rule_name, severity, count(*) AS checked_rows,
       count(*) FILTER (passed IS NOT TRUE) AS failed_rows
FROM order_rule_checks
GROUP BY ALL
