WITH {{network}}
SELECT route_id, route_name,
       CASE WHEN route_id IN ('MTA NYCT_Q12', 'MTABC_QM9', 'MTA NYCT_Q404') THEN FALSE ELSE active END AS active
FROM routes
