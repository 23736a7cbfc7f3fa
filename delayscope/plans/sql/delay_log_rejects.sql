-- Delay-log rows the import skips, with the first failing check.
SELECT log_row, source_file, reason FROM ({delay_log_parsed}) WHERE reason IS NOT NULL
