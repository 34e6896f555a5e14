SELECT range::DATE AS pickup_date FROM range(DATE '2014-01-01', DATE '2015-01-01', INTERVAL 1 DAY)
