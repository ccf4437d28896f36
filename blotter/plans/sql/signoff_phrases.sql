-- The phrases that open a closing greeting.
['Best regards', 'Regards', 'Thanks', 'Sincerely', 'Thank you']
