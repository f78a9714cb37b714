-- One metadata row per document, with its city.
SELECT search_id,
    section ->> 'status' AS status,
    section ->> 'json_endpoint' AS json_endpoint,
    section ->> 'created_at' AS created_at,
    section ->> 'processed_at' AS processed_at,
    section ->> 'google_flights_url' AS google_flights_url,
    section ->> 'raw_html_file' AS raw_html_file,
    section ->> 'prettify_html_file' AS prettify_html_file,
    try_cast((section -> 'total_time_taken')::TEXT AS DOUBLE) AS total_time_taken,
    arrival_city
FROM (SELECT *, content -> 'search_metadata' AS section FROM $search_documents)
