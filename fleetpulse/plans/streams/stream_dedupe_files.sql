-- Within one micro-batch a name keeps its earliest arrival.
SELECT filename, first_seen AS seen_at FROM $route_file_events WHERE status IN ('accepted', 'notprocessed')
