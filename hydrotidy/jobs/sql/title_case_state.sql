WITH recs AS (
  SELECT archive_name, record_no,
    list_filter(attrs, lambda a: lower(trim(a.key)) = 'state_name') AS hits
  FROM gis_features
  WHERE starts_with(lower(archive_name), 'dwa_')
), states AS (
  SELECT archive_name, record_no, hits[len(hits)].value AS s FROM recs WHERE len(hits) > 0
)
SELECT archive_name, record_no,
  CASE WHEN s IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(s) + 1), lambda i:
    CASE WHEN regexp_full_match(substring(s, i, 1), '\p{L}') AND (i = 1 OR NOT regexp_full_match(substring(s, i - 1, 1), '\p{L}'))
      THEN upper(substring(s, i, 1)) ELSE lower(substring(s, i, 1)) END), '') END AS state_title
FROM states
