SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY effective_ts NULLS FIRST, message_id NULLS FIRST,
                                  date NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS seq,
          row_number() OVER (PARTITION BY user_id ORDER BY effective_ts DESC NULLS LAST, message_id DESC NULLS LAST,
                                  date DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rseq
FROM geocoded_all
