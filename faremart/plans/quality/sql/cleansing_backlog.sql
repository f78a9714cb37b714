SELECT arrival_city, count(*) AS documents, count(DISTINCT search_id) AS searches,
    min(fetched_at) AS oldest_fetch, max(fetched_at) AS newest_fetch
FROM $search_documents ANTI JOIN search_metadata USING (search_id)
WHERE search_id IS NOT NULL
GROUP BY arrival_city
