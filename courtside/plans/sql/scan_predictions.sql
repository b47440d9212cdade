-- Game id and predicted winner of every stored record.
SELECT game_id, game_winner FROM predictions
