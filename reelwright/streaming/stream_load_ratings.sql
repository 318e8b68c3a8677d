SELECT event_no, delivered_on, user_id, movie_id, rating, epoch_seconds FROM rating_feed
