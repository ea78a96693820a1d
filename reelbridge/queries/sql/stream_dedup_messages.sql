SELECT DISTINCT message_id,
       make_timestamp(epoch_us(publish_time)) AS publish_time,
       make_timestamp(epoch_us(publish_time))::DATE AS publish_day,
       payload
FROM movie_messages
