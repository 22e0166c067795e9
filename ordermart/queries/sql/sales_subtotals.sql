SELECT year, region, category, grouping(year) = 1 AS all_years, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, sum(quantity)::BIGINT AS units,
       sum(line_amount)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS order_count
FROM (SELECT *, year(order_day)::INT AS year FROM sold_facts)
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
