-- One parameter row per document, with its city.
SELECT search_id,
    section ->> 'engine' AS engine,
    section ->> 'hl' AS hl,
    section ->> 'gl' AS gl,
    section ->> 'departure_id' AS departure_id,
    section ->> 'arrival_id' AS arrival_id,
    section ->> 'outbound_date' AS outbound_date,
    section ->> 'return_date' AS return_date,
    section ->> 'currency' AS currency,
    arrival_city
FROM (SELECT *, content -> 'search_parameters' AS section FROM $search_documents)
