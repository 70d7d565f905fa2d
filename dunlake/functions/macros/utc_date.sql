CAST(make_timestamp(epoch_us($x)) AS DATE)
