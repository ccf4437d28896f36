regexp_replace(text, '(?is)(' || array_to_string({{signoff_phrases}}, '|') || ').*', '')
