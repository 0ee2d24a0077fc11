WITH {{network}}, {{positions}}, {{frequency}}
SELECT stop_id, frequency FROM stop_frequency
