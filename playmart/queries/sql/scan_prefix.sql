SELECT file_path, line_text FROM song_lines
