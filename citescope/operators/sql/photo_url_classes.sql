-- The class of every cited URL of the photo site.
-- uses: url_authors, photo_paths
SELECT * FROM photo_paths WHERE url IN (SELECT url FROM url_authors WHERE family = 'photo')
