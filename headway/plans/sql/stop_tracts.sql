WITH {{network}}, {{tracts}}
SELECT stop_id, tract_id FROM stop_tracts
