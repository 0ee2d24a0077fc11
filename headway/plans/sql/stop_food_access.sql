WITH {{network}}, {{tracts}}
SELECT stop_id, tract_id, food_access_score FROM stop_food
