regexp_replace(text, '(--|__|\n[\t-\r\x1c-\x1f\x{85}\p{Z}]*\n)[^ \n]*\n?$', '')
