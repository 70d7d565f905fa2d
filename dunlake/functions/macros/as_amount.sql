try_cast(regexp_extract($x, '\A[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*\z', 1) AS DECIMAL(18, 2))
