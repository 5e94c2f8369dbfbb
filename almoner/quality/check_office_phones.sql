SELECT location, office_phone
FROM offices
WHERE NOT (length(office_phone) = 12 AND office_phone[4] = '-' AND office_phone[8] = '-')
