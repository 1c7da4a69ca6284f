lambda word: upper(word[1]) || lower(word[2:])
