-- The text reread as UTF-8, if its code points are the bytes of well-formed UTF-8.
CASE WHEN strlen($x) > length($x) AND regexp_full_match($x,
        '([\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}'
        || '|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}'
        || '|\xF4[\x80-\x8F][\x80-\xBF]{2})*')
    THEN decode(unhex(array_to_string([printf('%02x', unicode(letter)) FOR letter IN string_split($x, '')], '')))
    ELSE $x END
