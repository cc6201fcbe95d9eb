-- Non-blank lines of listed data files, stripped of surrounding white space.
SELECT DISTINCT l.s3_bucket, l.s3_key, l.line_no, trim(l.line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS payload
FROM landed_lines l
WHERE l.s3_key LIKE '%.jsonl.gz'
  AND trim(l.line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''
  AND EXISTS (SELECT 1 FROM landed_objects o WHERE o.s3_bucket = l.s3_bucket AND o.s3_key = l.s3_key)
