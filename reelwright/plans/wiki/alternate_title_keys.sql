-- The language and script keys under which pages give other titles of a film.
SELECT unnest([
    'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'Original title', 'Polish',
    'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish'
]) AS title_key
