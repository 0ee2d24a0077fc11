study_routes AS (
    SELECT agency_id, route_id, route_long_name
    FROM gtfs_routes
    WHERE starts_with(route_id, 'Q')
      AND route_id NOT IN ('Q92', 'Q93', 'Q96', 'Q97', 'Q107', 'Q108', 'Q109', 'Q121')
),
routes AS (
    SELECT CASE WHEN agency_id = 'MTA NYCT' THEN 'MTA NYCT_' ELSE 'MTABC_' END || route_id AS route_id,
           route_long_name AS route_name,
           TRUE AS active
    FROM study_routes
),
active_routes AS (
    SELECT DISTINCT route_id FROM routes WHERE active
),
stop_routes AS (
    SELECT DISTINCT st.stop_id,
           CASE WHEN r.agency_id = 'MTA NYCT' THEN 'MTA NYCT_' ELSE 'MTABC_' END || r.route_id AS route_id
    FROM gtfs_stop_times st
    JOIN gtfs_trips t ON t.trip_id = st.trip_id
    JOIN study_routes r ON r.route_id = t.route_id
),
stop_pick AS (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY feed_rank, line_no) AS rn
    FROM gtfs_stops
    WHERE stop_id IN (SELECT stop_id FROM stop_routes)
),
stop_parsed AS (
    SELECT stop_id, stop_name,
           TRY_CAST(regexp_replace(stop_lat, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat_raw,
           TRY_CAST(regexp_replace(stop_lon, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lon_raw
    FROM stop_pick
    WHERE rn = 1
),
stop_points AS (
    SELECT stop_id, stop_name,
           CASE WHEN isfinite(lat_raw) THEN lat_raw END AS latitude,
           CASE WHEN isfinite(lon_raw) THEN lon_raw END AS longitude
    FROM stop_parsed
),
queens_rings AS (
    SELECT shape_id, UNNEST(part) AS ring
    FROM (SELECT boro_code AS shape_id, UNNEST(geometry) AS part
          FROM borough_shapes
          WHERE properties['boroname'] = 'Queens')
),
queens_edges AS (
    SELECT shape_id, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM queens_rings, LATERAL generate_series(1, len(ring) - 1) AS g(i)
),
stop_in_queens AS (
    SELECT p.stop_id, e.shape_id,
           sum(CASE WHEN ((e.y1 > p.latitude) <> (e.y2 > p.latitude))
                     AND ((e.x1 - p.longitude) * (e.y2 - e.y1) - (e.y1 - p.latitude) * (e.x2 - e.x1))
                         * (e.y2 - e.y1) > 0
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM stop_points p, queens_edges e
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    GROUP BY p.stop_id, e.shape_id
),
stops AS (
    SELECT p.stop_id, p.stop_name,
           CASE WHEN p.stop_id IN (SELECT stop_id FROM stop_in_queens
                                   WHERE crossings % 2 = 1 AND NOT on_edge)
                THEN 'Queens' END AS borough,
           p.latitude, p.longitude,
           CASE WHEN p.latitude IS NOT NULL AND p.longitude IS NOT NULL
                THEN {'lon': p.longitude, 'lat': p.latitude} END AS geometry
    FROM stop_points p
)
