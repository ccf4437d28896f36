-- The phrases that open a legal footer, each as a pattern that runs to the end of the text.
list_transform([
    'This message is intended only for the use of the Addressee',
    'privileged and confidential',
    'If you are not the intended recipient',
    'Any review, retransmission, dissemination',
    'Information contained in this email may be confidential'
], lambda phrase: '(?is)' || phrase || '.*')
