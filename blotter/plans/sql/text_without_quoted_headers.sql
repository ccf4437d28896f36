regexp_replace(
    text,
    '(?i)-+[\t-\r\x1c-\x1f\x{85}\p{Z}]*Original Message[\t-\r\x1c-\x1f\x{85}\p{Z}]*-+|(From|To|Sent|Subject):[^\n]*',
    '', 'g')
