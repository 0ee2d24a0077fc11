WITH {{network}}, {{health}}
SELECT check_type, table_name, violation, count, result FROM schema_check
