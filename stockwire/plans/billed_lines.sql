-- Every bill line that has its bill, with the columns of both.
SELECT l.id AS line_id, l.* EXCLUDE (id), d.* EXCLUDE (id, tenant, family)
FROM bill_lines l JOIN bill_docs d
  ON d.tenant = l.tenant AND d.family = l.family AND d.id = l.doc_id
