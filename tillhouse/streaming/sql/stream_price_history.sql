-- uses: replay_price_history
SELECT * FROM replay_price_history
