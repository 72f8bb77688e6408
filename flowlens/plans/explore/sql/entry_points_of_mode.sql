SELECT poe, state, type FROM entry_points WHERE type = 'Air'
