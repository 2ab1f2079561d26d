SELECT * FROM {silver} s
