SELECT record_id, remark, grade, bay, lane, units, meter, fee, mass, humidity, reading, passed,
       signature, due_date, local_at, checked_at
FROM inspection_feed
