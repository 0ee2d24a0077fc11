WITH {{network}}, {{positions}}, {{redesign}}, {{tracts}}, {{equity_rates}}
SELECT c.transit_dependent, count(*) AS stop_count, avg(r.frequency_before) AS mean_before,
       avg(r.frequency_after) AS mean_after,
       round(avg(r.frequency_after) - avg(r.frequency_before), 6) AS mean_change,
       count(*) FILTER (WHERE r.change > 0) AS improved, count(*) FILTER (WHERE r.change < 0) AS worsened
FROM stop_tracts s
LEFT JOIN redesign r ON r.stop_id = s.stop_id
LEFT JOIN census c ON c.tract_id = s.tract_id
GROUP BY c.transit_dependent
