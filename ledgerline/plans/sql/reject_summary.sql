-- over star
SELECT r.fact, r.rule, r.rows, t.rejected_total FROM (SELECT fact, rule, count(*) AS rows FROM (SELECT fact, unnest(failed) AS rule FROM rejects) GROUP BY fact, rule) r JOIN (SELECT fact, count(*) AS rejected_total FROM rejects GROUP BY fact) t USING (fact)
