-- uses: judged_lines
SELECT step, rule,
       (SELECT count(*) FROM judged_lines WHERE coalesce(first_broken, 5) >= step) AS rows_in,
       (SELECT count(*) FROM judged_lines WHERE first_broken = step) AS removed,
       (SELECT count(*) FROM judged_lines WHERE coalesce(first_broken, 5) > step) AS rows_out,
       (SELECT count(*) FROM judged_lines WHERE breaks[step]) AS breaking
FROM (VALUES (1, 'no_customer'), (2, 'bad_quantity'), (3, 'bad_price'), (4, 'cancelled'))
    AS rules(step, rule)
