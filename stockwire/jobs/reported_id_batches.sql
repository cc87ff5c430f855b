-- The report rows' movement ids in lists of 500 per tenant and flow.
-- uses: movement_rows
WITH entries AS (
    SELECT tenant, trace.flow, busi_doc_id, row_number() OVER (
        PARTITION BY tenant, trace.flow ORDER BY busi_date NULLS LAST, busi_doc_id
    ) AS place
    FROM movement_rows
)
SELECT tenant, flow, ceil(place / 500)::INTEGER AS batch_no, count(*)::INTEGER AS id_count,
       string_agg(busi_doc_id, ',' ORDER BY place) AS id_list
FROM entries
GROUP BY ALL
