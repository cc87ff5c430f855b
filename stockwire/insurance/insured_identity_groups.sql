-- Each person with the group of all persons whom chains of shared cards reach.
WITH RECURSIVE uses AS (
    SELECT yb_id_card AS person, nullif(medical_insurance_no, '') AS card, count(*) AS bills
    FROM bill_docs
    WHERE family = 'sale' AND yb_id_card <> ''
    GROUP BY ALL
), reach (person, other) AS (
    SELECT person, person FROM uses
    UNION
    SELECT r.person, b.person
    FROM reach r JOIN uses a ON a.person = r.other JOIN uses b ON b.card = a.card
), members AS (
    SELECT person, min(other) AS group_id FROM reach GROUP BY person
), totals AS (
    SELECT group_id, count(DISTINCT person) AS persons, count(DISTINCT card) AS cards,
           sum(bills)::BIGINT AS bills
    FROM members JOIN uses USING (person)
    GROUP BY group_id
)
SELECT person AS yb_id_card, group_id, persons, cards, bills
FROM members JOIN totals USING (group_id)
