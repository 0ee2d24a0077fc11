WITH {{network}}, {{positions}}, {{redesign}}
SELECT stop_id, frequency_before, frequency_after, change FROM redesign
