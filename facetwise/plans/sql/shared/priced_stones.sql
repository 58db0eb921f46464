WITH subject AS ($sound_stones)
FROM ($model_prices)
